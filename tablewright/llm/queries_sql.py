"""DuckDB reference SQL for the exactly reproducible columns of the training-data queries."""

_LOWERCASE_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

# DuckDB has no built-in CRC-32, so compute it bit by bit. 3988292384 is the reflected CRC-32 polynomial.
_CRC32_OF_ID = """xor(4294967295, list_reduce(
    flatten([[(ascii(digit) >> place) & 1 FOR place IN range(8)] FOR digit IN string_split(doc_id::VARCHAR, '')]),
    lambda crc, next_bit: xor(crc >> 1, 3988292384 * (xor(crc, next_bit) & 1)), 4294967295))"""

BENCHMARK_HITS = f"""
WITH items AS (SELECT item_id, {_ALPHANUMERIC_WORDS} AS words FROM benchmark),
windows AS (
    SELECT DISTINCT item_id, width, array_to_string(words[place:place + width - 1], ' ') AS phrase
    FROM (SELECT *, least(len(words), 13) AS width, unnest(range(1, len(words) - least(len(words), 13) + 2)) AS place
          FROM items WHERE len(words) > 0)),
docs AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
ahead AS (
    SELECT doc_id, place,
           list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS words
    FROM placed),
phrases AS (
    SELECT doc_id, place, width, array_to_string(words[:width], ' ') AS phrase
    FROM ahead, (SELECT DISTINCT width FROM windows)),
hit_words AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + width)) AS hit
    FROM phrases JOIN windows USING (width, phrase)),
hits AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, list_sort(list(DISTINCT item)) AS items FROM hit_words GROUP BY ALL)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

SINGLE_TOKEN_SCORES = rf"""
WITH folded AS MATERIALIZED (SELECT doc_id, text, {_CRC32_OF_ID} % 10 = 0 AS held_out FROM documents),
tokens AS (
    SELECT doc_id, held_out, unnest(list_append(regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+'), ' end')) AS token
    FROM folded),
counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY ALL),
totals AS (SELECT coalesce(sum(seen), 0)::BIGINT AS train_tokens, count(*) AS vocabulary FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
       sum(log10((coalesce(seen, 0) + 0.1::DOUBLE) / (train_tokens + 0.1::DOUBLE * (vocabulary + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY ALL
"""

BASE_QUALITY_COUNTS = r"""
WITH docs AS (
    SELECT doc_id, whole, regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS whole FROM documents)),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
windows AS (
    SELECT doc_id, place,
           list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS phrase
    FROM placed),
repeated AS (SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT word) AS repeats
    FROM (SELECT doc_id, unnest(range(place, place + 8)) AS word FROM repeated) GROUP BY ALL)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeats, 0) AS n_repeat_words, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM docs LEFT JOIN covered USING (doc_id)
"""
