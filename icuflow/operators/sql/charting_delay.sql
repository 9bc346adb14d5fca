-- Arrival delay of chart and output signal rows, per signal.
WITH r AS (
  SELECT CASE {chart_case} END AS feature, charttime, storetime FROM chartevents WHERE itemid IN ({chart_items})
  UNION ALL
  SELECT CASE {output_case} END, charttime, storetime FROM outputevents WHERE itemid IN ({output_items})),
d AS (SELECT feature, storetime, (epoch(storetime) - epoch(charttime)) / 60.0 AS delay FROM r)
SELECT feature, count(*) AS rows, count(storetime) AS timed_rows, avg(delay) AS mean_delay_minutes,
       max(delay) AS max_delay_minutes, count(*) FILTER (WHERE delay > 60) AS late_1h,
       count(*) FILTER (WHERE delay > 1440) AS late_1d
FROM d GROUP BY feature
