"""DuckDB queries for the corpus jobs that can be expressed in SQL."""

EXACT_DEDUP = r"""
WITH normalised AS (
    SELECT doc_id, length(coalesce(text, '')) AS chars,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id, first(doc_id) OVER preferred AS keep_id, count(*) OVER (PARTITION BY content) AS group_size,
    row_number() OVER preferred = 1 AS kept, sha256(content) AS text_sha256
FROM normalised
WINDOW preferred AS (PARTITION BY content ORDER BY chars DESC, doc_id NULLS LAST)
"""

_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_CONTAMINATION = f"""
WITH docs AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id, {_WORDS_SQL} AS words FROM benchmark),
item_starts AS (
    SELECT item_id, words, least(len(words), 10) AS width, unnest(range(1, greatest(len(words) - 8, 2))) AS start
    FROM items WHERE len(words) > 0
),
windows AS (SELECT item_id, width, array_to_string(words[start:start + width - 1], ' ') AS phrase FROM item_starts),
doc_words AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS start FROM docs),
onward AS (
    SELECT doc_id, start,
        list(word) OVER (PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM doc_words
),
stretches AS (
    SELECT doc_id, start, width, array_to_string(words[1:width], ' ') AS phrase
    FROM onward JOIN (SELECT DISTINCT width FROM windows) ON width <= len(words)
),
hit_words AS (
    SELECT doc_id, item_id, unnest(range(start, start + width)) AS place
    FROM stretches JOIN windows USING (width, phrase)
),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS item_ids
    FROM hit_words GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""
