WITH copies AS (
  SELECT DISTINCT regexp_extract(file_name, '^(.+)-usd-max \(([0-9]+)\)\.csv$', 1) AS asset,
         CAST(regexp_extract(file_name, '^(.+)-usd-max \(([0-9]+)\)\.csv$', 2) AS INTEGER) AS copy,
         snapped_at, price AS redownload_price
  FROM history_rows WHERE regexp_matches(file_name, '^(.+)-usd-max \(([0-9]+)\)\.csv$')),
wanted AS (SELECT DISTINCT asset, copy FROM copies),
originals AS (
  SELECT DISTINCT w.asset, w.copy, h.snapped_at, h.price AS original_price
  FROM history_rows h JOIN wanted w ON regexp_extract(h.file_name, '^(.+)-usd-max\.csv$', 1) = w.asset
  WHERE regexp_matches(h.file_name, '^.+-usd-max\.csv$')),
only_original AS (
  SELECT *, row_number() OVER (PARTITION BY asset, copy, snapped_at ORDER BY original_price NULLS FIRST) AS place
  FROM (SELECT * FROM originals EXCEPT SELECT * FROM copies)),
only_copy AS (
  SELECT *, row_number() OVER (PARTITION BY asset, copy, snapped_at ORDER BY redownload_price NULLS FIRST) AS place
  FROM (SELECT * FROM copies EXCEPT SELECT * FROM originals)),
pairs AS (
  SELECT coalesce(o.asset, c.asset) AS asset, coalesce(o.copy, c.copy) AS copy,
         CASE WHEN o.asset IS NULL THEN c.snapped_at ELSE o.snapped_at END AS snapped_at, o.original_price, c.redownload_price
  FROM only_original o FULL OUTER JOIN only_copy c
    ON o.asset = c.asset AND o.copy = c.copy AND o.snapped_at IS NOT DISTINCT FROM c.snapped_at AND o.place = c.place)
SELECT *, CASE WHEN NOT EXISTS (SELECT 1 FROM copies c WHERE c.asset = p.asset AND c.copy = p.copy AND c.snapped_at IS NOT DISTINCT FROM p.snapped_at)
               THEN 'only_original'
               WHEN NOT EXISTS (SELECT 1 FROM originals o WHERE o.asset = p.asset AND o.copy = p.copy AND o.snapped_at IS NOT DISTINCT FROM p.snapped_at)
               THEN 'only_redownload' ELSE 'price_changed' END AS change
FROM pairs p
