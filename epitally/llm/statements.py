"""DuckDB SQL reference implementations of the exact text queries."""

from string import ascii_lowercase, ascii_uppercase

_WORDS_SQL = rf"""regexp_extract_all(
    translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_CONTAMINATION_SQL = f"""
WITH docs AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id, {_WORDS_SQL} AS words FROM benchmark),
windows AS (
    SELECT item_id, least(13, len(words)) AS size,
           unnest([words[i:i + 12] FOR i IN range(1, greatest(2, len(words) - 11))]) AS run
    FROM items WHERE len(words) > 0),
stretches AS (
    SELECT doc_id, size, unnest(generate_series(1, len(words) - size + 1)) AS start,
           unnest([words[i:i + size - 1] FOR i IN generate_series(1, len(words) - size + 1)]) AS run
    FROM docs JOIN (SELECT DISTINCT size FROM windows) ON size <= len(words)),
hit_words AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + size)) AS place
    FROM stretches JOIN windows USING (size, run)),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hit_words GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256,
       coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

REPEATED_PASSAGES_SQL = r"""
WITH docs AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
windows AS (
    SELECT doc_id, unnest(generate_series(1, len(words) - 12)) AS start,
           unnest([words[i:i + 12] FOR i IN generate_series(1, len(words) - 12)]) AS run
    FROM docs),
repeats AS (SELECT doc_id, start FROM windows QUALIFY min(doc_id) OVER (PARTITION BY run) < doc_id),
removed AS (SELECT unnest(range(start, start + 13)) AS place, doc_id FROM repeats),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM placed ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (doc_id)
"""

# Covers only the columns for the three base phrases; the others depend on fuzzy matching.
BASE_LICENSE_PHRASES_SQL = f"""
WITH docs AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
places AS (
    SELECT doc_id, unnest(range(len(words))) AS start,
           unnest([CASE WHEN words[i:i + 3] = ['under', 'the', 'mit', 'license'] THEN 'mit'
                        WHEN words[i:i + 3] = ['apache', 'license', 'version', '2'] THEN 'apache-2'
                        WHEN words[i:i + 2] = ['cc', 'by', 'nc'] THEN 'cc-by-nc'
                   END FOR i IN generate_series(1, len(words))]) AS label
    FROM docs)
SELECT doc_id, any_value(len(words)) AS n_words, count(label) AS n_base,
       min(start) AS first_word, max(start) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM docs LEFT JOIN (FROM places WHERE label IS NOT NULL) USING (doc_id)
GROUP BY doc_id
"""
