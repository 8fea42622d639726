SELECT series_id, period,
       CASE WHEN substr(period, 6, 2) <> '13' THEN CAST(period || '-01' AS DATE) END AS period_start,
       substr(period, 6, 2) = '13' AS is_annual,
       latest.v AS value, latest.f AS footnote_codes, latest.r AS released_at, versions
FROM (
  SELECT series_id, period, max({'r': released_at, 'v': value, 'f': footnote_codes}) AS latest,
         count(DISTINCT released_at) AS versions
  FROM labor_valid GROUP BY series_id, period
)
