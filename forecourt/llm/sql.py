"""Brute-force DuckDB reference SQL that defines the expected results of selected queries."""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scored QUALIFY rank <= 20
"""

REPEATED_PASSAGES = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT *,
        CASE WHEN count(*) OVER ahead = 13 THEN string_agg(word, ' ') OVER ahead END AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), judged AS (
    SELECT *, passage IS NOT NULL AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS repeats
    FROM windows
), covered AS (
    SELECT *,
        bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""

BENCHMARK_LEAKS = r"""
WITH split AS (
    SELECT is_item, id, regexp_extract_all(regexp_replace(lower(text),
        '[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]', ' \0 ', 'g'
    ), '[\pL\pM\pN]+') AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION SELECT true, item_id, text FROM benchmark
    )
), words AS (
    SELECT is_item, id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), runs AS (
    SELECT is_item, id, place, list(word) OVER ahead AS run
    FROM words
    WINDOW ahead AS (
        PARTITION BY is_item, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
), items AS (
    SELECT id AS item_id, run AS shingle, count(*) OVER (PARTITION BY id) AS size
    FROM (SELECT DISTINCT id, run FROM runs WHERE is_item AND (len(run) = 5 OR place = 1))
), shingles AS (
    SELECT DISTINCT id, run[:width] AS shingle
    FROM runs, (SELECT DISTINCT len(shingle) AS width FROM items) WHERE NOT is_item
)
SELECT id AS doc_id, item_id, count(*) / size AS containment
FROM shingles JOIN items USING (shingle)
GROUP BY id, item_id, size HAVING 5 * count(*) >= 4 * size
"""

FILTER_INTERACTIONS = r"""
WITH RECURSIVE orders(filter_order) AS (
    SELECT '' UNION ALL
    SELECT filter_order || letter FROM orders, unnest(['A', 'B', 'C', 'D', 'E']) AS letters(letter)
    WHERE NOT contains(filter_order, letter)
), split AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT doc_id, part, concat(
        if(len(words) < 50, 'A', ''),
        if(100 * len(list_distinct(words)) < 65 * len(words), 'B', ''),
        if(100 * len(regexp_extract_all(body, '[A-Z]')) > 5 * length(body), 'C', ''),
        if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
        if(min(doc_id) OVER (PARTITION BY body) < doc_id, 'E', '')) AS failed
    FROM split
), steps AS (
    SELECT *, substr(filter_order, step, 1) AS letter, contains(failed, letter) AS fails,
        translate(failed, left(filter_order, step - 1), '') <> failed AS is_gone,
        fails AND NOT is_gone AS goes
    FROM judged LEFT JOIN labels USING (doc_id), orders, range(1, 6) AS numbers(step)
    WHERE length(filter_order) = 5
)
SELECT part, filter_order, step::INT AS step, count(*) FILTER (NOT fails AND NOT is_gone) AS kept,
    count(*) FILTER (goes) AS removed, count(*) FILTER (fails AND is_gone) AS redundant,
    count(*) FILTER (failed = letter) AS unique_fails,
    count(*) FILTER (goes AND quality = 1) AS good_lost,
    count(*) FILTER (goes AND toxic = 1) AS toxic_lost,
    (sum(count(*) FILTER (goes)) OVER (PARTITION BY part, letter))::BIGINT AS shapley,
    letter AS "filter"
FROM steps GROUP BY part, filter_order, step, letter
"""

INFILLING_DIGESTS = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body, sha256('42:' || doc_id) AS digest,
        regexp_extract_all(body, '[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+') AS units
    FROM documents
), drawn AS (
    SELECT *, len(units) AS n,
        [('0x' || substr(digest, place, 8))::BIGINT FOR place IN [1, 9, 17, 25]] AS draws
    FROM split
), chosen AS (
    SELECT *, list_sort([draws[1] % (n + 1), draws[2] % (n + 1)]) AS cuts,
        CASE WHEN body = '' OR regexp_matches(body, '<[PSM]>') OR draws[3] % 100 >= 50 THEN 'plain'
            WHEN draws[4] % 100 < 80 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn
), pieces AS (
    SELECT *, coalesce(array_to_string(units[1:cuts[1]], ''), '') AS head,
        coalesce(array_to_string(units[cuts[1] + 1:cuts[2]], ''), '') AS middle,
        coalesce(array_to_string(units[cuts[2] + 1:n], ''), '') AS tail
    FROM chosen
)
SELECT doc_id, n, form, if(form = 'plain', NULL, length(head)) AS prefix_chars,
    if(form = 'plain', NULL, length(middle)) AS middle_chars,
    sha256(CASE form WHEN 'plain' THEN body
        WHEN 'psm' THEN '<P>' || head || '<S>' || tail || '<M>' || middle
        ELSE '<S>' || tail || '<P>' || head || '<M>' || middle END) AS output_sha256,
    sha256(body) AS restored_sha256
FROM pieces
"""
