"""Brute-force reference implementations of selected corpus queries in DuckDB SQL."""

_WORDS_EXPR = r"regexp_extract_all(coalesce({text}, ''), '[^\x20\x09-\x0D]+')"

_LOWERCASE_EXPR = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

# Connected components of `nodes`, labeled by lowest node id. `links` must hold both directions.
_COMPONENTS_CTE = """
reached(node, root) AS (
    SELECT node, node FROM nodes
    UNION
    SELECT other, root FROM reached JOIN links USING (node) WHERE root < other
),
components AS (SELECT node, min(root) AS component_id FROM reached GROUP BY node)
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE
split AS (SELECT doc_id AS node, {_WORDS_EXPR.format(text=_LOWERCASE_EXPR)} AS words FROM documents),
shingles AS (
    SELECT DISTINCT node, unnest([
        array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))
    ]) AS shingle
    FROM split WHERE len(words) > 0
),
nodes AS (
    SELECT node, count(shingle) AS size FROM split LEFT JOIN shingles USING (node) GROUP BY node
),
shared AS (
    SELECT a.node, b.node AS other, count(*) AS n
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.node <> b.node GROUP BY ALL
),
links AS (
    SELECT shared.node, other
    FROM shared JOIN nodes a ON a.node = shared.node JOIN nodes b ON b.node = other
    WHERE 100 * n >= 85 * (a.size + b.size - n)
),
{_COMPONENTS_CTE}
SELECT node AS doc_id, size AS n_shingles, component_id, node = component_id AS kept
FROM nodes JOIN components USING (node)
"""

DEDUPLICATED_SUBSTRINGS = f"""
WITH
split AS (SELECT doc_id, {_WORDS_EXPR.format(text="text")} AS words FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS phrase, count(*) OVER ahead = 13 AS is_whole
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
),
judged AS (
    SELECT *, is_whole AND doc_id > min(doc_id) OVER (PARTITION BY phrase) AS is_later FROM windows
),
covered AS (
    SELECT *, bool_or(is_later) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS goes
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (goes) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""

SIMILAR_VECTOR_GROUPS = f"""
WITH RECURSIVE
nodes AS (SELECT vec_id AS node, label, embedding::DOUBLE[] AS vector FROM embeddings),
usable AS MATERIALIZED (
    SELECT * FROM nodes
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN vector])
        AND list_bool_or([x <> 0 FOR x IN vector])
),
links AS (
    SELECT a.node, b.node AS other
    FROM usable a JOIN usable b ON a.label = b.label AND len(a.vector) = len(b.vector)
    WHERE a.node <> b.node AND list_cosine_similarity(a.vector, b.vector) >= 0.98
),
{_COMPONENTS_CTE}
SELECT node AS vec_id, count(other) AS n_links, component_id, node = component_id AS kept
FROM components LEFT JOIN links USING (node) GROUP BY ALL
"""

SOURCE_DIVERGENCE = rf"""
WITH
docs AS (
    SELECT doc_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        regexp_extract_all({_LOWERCASE_EXPR}, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
    FROM documents
),
uses AS (SELECT doc_id, lang, source, unnest(terms) AS term FROM docs),
kept AS (
    SELECT lang, term, count(*) AS in_lang FROM uses GROUP BY ALL HAVING count(DISTINCT doc_id) >= 10
),
sources AS (SELECT DISTINCT lang, source FROM docs),
counts AS (
    SELECT lang, source, term, in_lang, count(doc_id) AS own
    FROM sources JOIN kept USING (lang) LEFT JOIN uses USING (lang, source, term) GROUP BY ALL
),
shares AS (
    SELECT *, 1 + 1000000000::HUGEINT * (own + 2) // sum(own + 2) OVER whole AS p,
        1 + 1000000000::HUGEINT * (in_lang + 2) // sum(in_lang + 2) OVER whole AS q
    FROM counts WINDOW whole AS (PARTITION BY lang, source)
),
amounts(lang, source, part, item, amount) AS (
    SELECT lang, a.source, 'pair', b.source, (a.p - b.p) * (a.p - b.p) // (a.p + b.p)
    FROM shares a JOIN shares b USING (lang, term) WHERE a.source <> b.source
    UNION ALL
    SELECT lang, a.source, 'pair', b.source, 0
    FROM sources a JOIN sources b USING (lang) WHERE a.source <> b.source
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q)
    FROM shares WHERE own > 0 AND p > q
)
SELECT lang, source, part, item, sum(amount)::BIGINT AS value,
    (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM amounts GROUP BY lang, source, part, item QUALIFY part = 'pair' OR rank <= 10
"""

_SEARCH_TERM_EXPR = rf"unnest(regexp_extract_all({_LOWERCASE_EXPR}, '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'))"

BENCHMARK_SEARCH = f"""
WITH
uses AS (SELECT doc_id, {_SEARCH_TERM_EXPR} AS term FROM documents),
asked AS (SELECT item_id, {_SEARCH_TERM_EXPR} AS term FROM benchmark),
corpus AS (SELECT count(DISTINCT doc_id) AS docs, count(*) AS total FROM uses),
postings AS (SELECT doc_id, term, count(*) AS tf FROM uses GROUP BY ALL),
weights AS (
    SELECT term, floor(1000 * ln((2 * docs + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM postings, corpus GROUP BY term, docs
),
lengths AS (
    SELECT doc_id, 75 + 25 * count(*) * docs // total AS m
    FROM uses, corpus GROUP BY doc_id, docs, total
),
scores AS (
    SELECT item_id, doc_id, sum(w * (1000000000 * tf // (1000 * tf + 12 * m)))::BIGINT AS score
    FROM asked JOIN weights USING (term) JOIN postings USING (term) JOIN lengths USING (doc_id)
    GROUP BY ALL HAVING score > 0
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank,
    doc_id, score
FROM scores QUALIFY rank <= 20
"""

# Ground truth for measuring the recall of `nearest_embeddings`.
EXACT_NEAREST_EMBEDDINGS = """
WITH
usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
        AND list_bool_or([x <> 0 FOR x IN embedding])
),
scores AS (
    SELECT a.vec_id AS query_id, b.vec_id, list_cosine_similarity(a.vector, b.vector) AS score
    FROM usable a JOIN usable b ON len(a.vector) = len(b.vector)
    WHERE a.vec_id % 50 = 0 AND a.vec_id <> b.vec_id
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
    vec_id, score
FROM scores QUALIFY rank <= 5
"""
