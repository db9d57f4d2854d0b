"""DuckDB reference implementations of the corpus queries, for the parts that can be expressed in SQL."""

_LOWER_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_ALNUM_WORDS_SQL = (
    rf"regexp_extract_all({_LOWER_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
_NON_WHITESPACE_PATTERN_SQL = r"'[^\x20\x09-\x0D]+'"


def _word_windows_sql(size: int) -> str:
    """Build SQL for each 1-based word position in ``docs`` and the window of up to ``size`` words starting there."""
    return f"""
        SELECT doc_id, start,
               list(word) OVER (PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND {size - 1} FOLLOWING)
                   AS ahead
        FROM (SELECT doc_id, unnest(words) AS word, unnest(range(1, len(words) + 1)) AS start FROM docs)"""


BENCHMARK_OVERLAP = f"""
WITH docs AS (SELECT doc_id, {_ALNUM_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id, words, least(len(words), 10) AS size
          FROM (SELECT item_id, {_ALNUM_WORDS_SQL} AS words FROM benchmark) WHERE len(words) > 0),
item_windows AS (
    SELECT item_id, size, unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS part FROM items),
doc_windows AS (
    SELECT doc_id, start, size, ahead[:size] AS part FROM ({_word_windows_sql(10)}), (SELECT DISTINCT size FROM items)),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS ids
    FROM (SELECT doc_id, item_id, unnest(range(start, start + size)) AS word
          FROM doc_windows JOIN item_windows USING (size, part))
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
       sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

REPEATED_WINDOWS = f"""
WITH docs AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), {_NON_WHITESPACE_PATTERN_SQL}) AS words FROM documents),
windows AS (SELECT * FROM ({_word_windows_sql(13)}) WHERE len(ahead) = 13),
repeated AS (SELECT doc_id, start FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY ahead)),
removed AS (SELECT doc_id, unnest(range(start, start + 13)) AS place FROM repeated),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS rest
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(1, len(words) + 1)) AS place FROM docs)
    ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(rest, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (doc_id)
"""

# The license scan for family phrases only, omitting the labels and score that depend on the other templates.
LICENSE_FAMILY_PHRASES = f"""
WITH docs AS (SELECT doc_id, {_ALNUM_WORDS_SQL} AS words FROM documents),
phrases(phrase, label) AS (
    VALUES (['cc', 'by'], 'cc-by'), (['general', 'public', 'license'], 'gpl'),
           (['all', 'rights', 'reserved'], 'reserved')),
places AS (
    SELECT doc_id, label, start - 1 AS place FROM ({_word_windows_sql(3)}) JOIN phrases ON ahead[:len(phrase)] = phrase)
SELECT doc_id, len(words) AS n_words, count(place) AS n_base, min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM docs LEFT JOIN places USING (doc_id)
GROUP BY ALL
"""

# The baseline columns of lattice_scores: token counts and the word model with add-one smoothing.
ADD_ONE_WORD_SCORES = f"""
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append(regexp_extract_all({_LOWER_TEXT_SQL}, {_NON_WHITESPACE_PATTERN_SQL}), ' ')) AS token
    FROM documents JOIN folds USING (doc_id)),
counts AS (SELECT token, count(*) AS n FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(n), 0)::BIGINT AS total, count(*) AS kinds FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(n) AS n_known, total AS train_tokens,
       sum(log10((coalesce(n, 0) + 1) / (total + kinds + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY ALL
"""
