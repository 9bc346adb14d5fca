"""License notices in running text, exact and with small edits.

A notice that matches with at most ``k`` edits, cut into ``k + 1`` pieces, has at least one
piece without an edit. Plain substring search for the pieces therefore finds every candidate
place, and only there does the fuzzy regular expression count the edits.
"""

from __future__ import annotations

from typing import NamedTuple

import regex
from pyspark.sql import DataFrame

from icuflow.llm.rows import fields, id_and_bytes, map_rows, plain_words

# Phrases that name a license without room for doubt, as lower-case words.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


class Notice(NamedTuple):
    """A short notice. The words of ``name`` must appear unedited: it is set where few edits there make another license."""

    label: str
    text: str
    name: str = ""


NOTICES = (
    Notice("agpl-3", "gnu affero general public license"),
    Notice("apache-2", "licensed under the apache license version 2 0"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification"),
    Notice("cc-by", "licensed under cc by 4 0", "cc by 4"),
    Notice("cc-by-nc", "licensed under cc by nc 4 0", "by nc"),
    Notice("cc-by-sa", "licensed under cc by sa 4 0", "by sa"),
    Notice("gpl-3", "licensed under the gnu general public license version 3"),
    Notice("lgpl", "gnu lesser general public license"),
    Notice("mit", "released under the mit license", "mit"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy"),
    Notice("mpl-2", "subject to the terms of the mozilla public license"),
)

_NUMBER = regex.compile(rb"(?<= )\d+(?= )")
_LATER_VERSION = regex.compile(rb" (?:version |ver |v )?(\d+)(?= )")
_HITS = "array<struct<label: string, first_word: bigint, last_word: bigint, edits: int, similarity: double>>"


def pieces(text: bytes, edits: int) -> list[tuple[int, bytes]]:
    """``text`` cut into ``edits + 1`` parts of nearly equal length, each with its offset."""
    cuts = [len(text) * i // (edits + 1) for i in range(edits + 2)]
    return [(a, text[a:b]) for a, b in zip(cuts, cuts[1:])]


def same_license(notice: Notice, match: bytes, rest: bytes) -> bool:
    """Whether a place that resembles a notice names its license: edits may not touch the name or a version.

    Where the notice has no version but its license does, none or that one may follow in ``rest``.
    """
    match, numbers = b" %b " % match, _NUMBER.findall(b" %b " % notice.text.encode())
    found = _NUMBER.findall(match)
    if notice.name and b" %b " % notice.name.encode() not in match or found != numbers[:len(found)] or numbers and not found:
        return False
    later = _LATER_VERSION.match(rest)
    version = notice.label.rpartition("-")[2].encode()
    return bool(numbers) or not version.isdigit() or later is None or later[1] == version


class LicenseScanner:
    """Searches one text at a time; ``error_rate`` is the share of a notice's characters that may differ."""

    def __init__(self, phrases: dict[str, str], notices: tuple[Notice, ...], error_rate: float):
        self.phrases = [(f" {' '.join(p.split())} ".encode(), label) for p, label in phrases.items()]
        self.notices, self.seeds = [], {}
        for notice in notices:
            text = notice.text.encode()
            edits = int(len(text) * error_rate)
            pattern = regex.compile(rb"(?<= )(?:%b){e<=%d}(?= )" % (regex.escape(text, literal_spaces=True), edits), regex.BESTMATCH)
            for offset, piece in pieces(text, edits):
                self.seeds.setdefault(piece, []).append((len(self.notices), offset))
            self.notices.append((notice, len(text), edits, pattern))

    def exact(self, line: bytes) -> list[tuple]:
        found = []
        for phrase, label in self.phrases:
            at = line.find(phrase)
            while at >= 0:
                found.append((at + 1, at + len(phrase) - 1, label, 0, 1.0))
                at = line.find(phrase, at + 1)
        return in_words(line, found)

    def fuzzy(self, line: bytes) -> list[tuple]:
        windows: set[tuple[int, int]] = set()
        for piece, users in self.seeds.items():
            at = line.find(piece)
            while at >= 0:
                windows.update((notice, at - offset) for notice, offset in users)
                at = line.find(piece, at + 1)
        found: list[tuple] = []
        last = None
        # Each window has room for one notice, so the time grows with the places, not their square.
        for notice, start in sorted(windows):
            wanted, length, edits, pattern = self.notices[notice]
            match = pattern.search(line, max(0, start - edits - 1), start + length + edits + 1)
            if match is None or not same_license(wanted, match.group(), line[match.end():match.end() + 20]):
                continue
            wrong = sum(match.fuzzy_counts)
            hit = (match.start(), match.end(), wanted.label, wrong, 1 - wrong / length)
            if last == notice and hit[0] < found[-1][1]:  # the same place, seen from another piece
                found[-1] = min(found[-1], hit, key=lambda h: h[3])
            else:
                found.append(hit)
            last = notice
        return in_words(line, found)

    def __call__(self, key, data: bytes):
        words = plain_words(data)
        line = b" %b " % b" ".join(words)
        yield key, len(words), self.exact(line), self.fuzzy(line)


def in_words(line: bytes, found: list[tuple]) -> list[tuple]:
    """Hits (start, end, label, edits, similarity) in order, as (label, first word, last word, edits, similarity)."""
    out, word, at = [], -1, 0
    for start, end, label, edits, similarity in sorted(found):
        word, at = word + line.count(b" ", at, start), start
        out.append((label, word, word + line.count(b" ", start, end), edits, similarity))
    return out


def scan_licenses(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    phrases: dict[str, str] = PHRASES, notices: tuple[Notice, ...] = NOTICES, error_rate: float = 0.08,
) -> DataFrame:
    """Every license phrase and notice of every document, with its word span (words from 0).

    One row per input row: the id, ``n_words``, ``phrases`` (exact places of ``phrases``) and
    ``notices`` (places within ``error_rate`` edits per character of a notice). A null or empty
    text has no words and no places; repeated rows are each scanned.
    """
    schema = fields(docs, id_col, ("n_words", "bigint"), ("phrases", _HITS), ("notices", _HITS))
    return map_rows(id_and_bytes(docs, id_col, text_col), LicenseScanner(phrases, notices, error_rate), schema)
