WITH texts AS (
  SELECT true AS is_item, item_id AS id, text FROM benchmark
  UNION ALL
  SELECT false, doc_id, text FROM documents
), worded AS MATERIALIZED (
  SELECT row_number() OVER () AS row_no, is_item, id,
         regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
  FROM texts
), windows AS MATERIALIZED (
  SELECT DISTINCT id AS item_id, width,
         unnest(list_transform(range(1, len(words) - width + 2), lambda i: array_to_string(words[i : i + width - 1], ' ')))
           AS phrase
  FROM (SELECT *, least(len(words), 13) AS width FROM worded WHERE is_item AND len(words) > 0)
), placed AS (
  SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded WHERE NOT is_item
), runs AS (
  SELECT row_no, place, list(word) OVER (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS run
  FROM placed
), phrases AS (
  SELECT row_no, place, array_to_string(run[1 : width], ' ') AS phrase
  FROM runs JOIN (SELECT DISTINCT width FROM windows) ON len(run) >= width
), hits AS (
  SELECT row_no, count(DISTINCT hit) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS items
  FROM (SELECT row_no, item_id, unnest(range(place, place + width)) AS hit FROM phrases JOIN windows USING (phrase))
  GROUP BY row_no
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM worded LEFT JOIN hits USING (row_no)
WHERE NOT is_item
