"""DuckDB statements of those columns of the corpus queries that SQL can state. The tests compare the two."""

_WORDS_SQL_TEMPLATE = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_LOWERCASE_TEXT_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

TEXT_STATISTICS = rf"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS text, {_WORDS_SQL_TEMPLATE.format("text")} AS words,
        [line FOR line IN string_split(coalesce(text, ''), chr(10))
         IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 3)) AS start,
        unnest([words[i:i + 4] FOR i IN range(1, len(words) - 3)]) AS five
    FROM split
), twice AS (
    SELECT doc_id, start FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT start + step) AS words FROM twice, range(5) AS steps(step) GROUP BY doc_id
)
SELECT doc_id, len(split.words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(covered.words, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE split AS (
    SELECT doc_id, {_WORDS_SQL_TEMPLATE.format(_LOWERCASE_TEXT_SQL)} AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest([words[i:i + 4] FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM split WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS size FROM split LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), common AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS size
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT one, other FROM common JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common.size >= 80 * (a.size + b.size - common.size)
), reached(doc_id, target) AS (
    SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, other FROM reached JOIN links ON one = target
)
SELECT doc_id, size AS n_shingles, min(target) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""

# DuckDB has no CRC-32, so the ids of the held-out documents come from a view named held_out.
UNIGRAM_SCORES = f"""
WITH tokens AS (
    SELECT doc_id, doc_id IN (FROM held_out) AS held_out, unnest({_WORDS_SQL_TEMPLATE.format(_LOWERCASE_TEXT_SQL)} || ['']) AS token
    FROM documents
), counts AS (
    SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(seen), 0)::BIGINT AS train_tokens, count(*) AS kinds FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
    sum(log10((coalesce(seen, 0) + 1) / (train_tokens + kinds + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY ALL
"""

SOURCE_DIVERGENCE = rf"""
WITH texts AS (
    SELECT row_number() OVER () AS document, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
    FROM documents
), uses AS (
    SELECT document, lang, source, unnest(terms) AS term FROM texts
), kept AS (
    SELECT lang, term, count(*) AS in_language FROM uses GROUP BY ALL HAVING count(DISTINCT document) >= 30
), counts AS (
    SELECT lang, source, term, in_language, count(document) AS own
    FROM (SELECT DISTINCT lang, source FROM texts) LEFT JOIN kept USING (lang) LEFT JOIN uses USING (lang, source, term)
    GROUP BY ALL
), shares AS (
    SELECT lang, source, term, own, 1 + 1000000000 * (own + 5) // sum(own + 5) OVER whole AS p,
        1 + 1000000000 * (in_language + 5) // sum(in_language + 5) OVER whole AS q
    FROM counts WINDOW whole AS (PARTITION BY lang, source)
), findings AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, sum(abs(a.p - b.p)) AS value
    FROM shares a JOIN shares b ON a.lang = b.lang AND a.term IS NOT DISTINCT FROM b.term AND a.source <> b.source
    GROUP BY ALL
    UNION ALL SELECT lang, source, 'term', term, p - q FROM shares WHERE own > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
    (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM findings QUALIFY part = 'pair' OR rank <= 50
"""

CONVERSATION_DIGESTS = """
WITH turns AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations
), joined AS (
    SELECT conv_id, count(*) AS n_turns,
        string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn NULLS LAST, role, text) AS said,
        string_agg(if(role = 'assistant', text, ''), '' ORDER BY turn NULLS LAST, role, text) AS learned
    FROM turns GROUP BY conv_id
)
SELECT conv_id, n_turns, sha256(said) AS turns_sha256, length(learned) AS loss_chars, sha256(learned) AS loss_sha256
FROM joined
"""
