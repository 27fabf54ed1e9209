"""DuckDB reference SQL used by the tests to check the exactly specified parts of query results."""

TEXT_STATISTICS_SQL = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(coalesce(text, ''), chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 6)) AS start,
           unnest(list_transform(range(1, len(words) - 6),
                                 lambda i: array_to_string(words[i:i + 7], ' '))) AS content
    FROM split
), repeated AS (
    SELECT doc_id, start FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, content) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT start + step) AS n FROM repeated, range(8) steps(step) GROUP BY 1
)
SELECT doc_id,
       len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""

# Assumes turn numbers are unique within a conversation and no text contains a control token.
MAXIMAL_TRANSCRIPTS_SQL = r"""
WITH rendered AS (
    SELECT conv_id, count(*) AS n_turns,
           string_agg('<|im_start|>' || coalesce(role, 'unknown') || chr(10) || coalesce(text, '')
                      || '<|im_end|>' || chr(10), '' ORDER BY turn) AS text
    FROM (SELECT DISTINCT conv_id, turn, role, text FROM conversations)
    GROUP BY conv_id
)
SELECT min(conv_id) AS conv_id, n_turns, count(*) AS copies, text
FROM rendered
WHERE NOT EXISTS (
    SELECT 1 FROM rendered longer
    WHERE longer.n_turns > rendered.n_turns AND starts_with(longer.text, rendered.text)
)
GROUP BY n_turns, text
"""

# A lossless tokenizer round-trips every text unchanged.
TEXT_CHECKSUMS_SQL = (
    "SELECT doc_id, sha256(coalesce(text, '')) AS decoded_sha256 FROM documents"
)

PASSAGE_DEDUP_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS content
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
    QUALIFY count(*) OVER ahead = 13
), repeated AS (
    SELECT doc_id, place FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY content)
), removed AS (
    SELECT doc_id, place + unnest(range(13)) AS place FROM repeated
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM placed ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""
