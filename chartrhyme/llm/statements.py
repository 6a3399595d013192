"""Reference DuckDB SQL queries that define the expected results of the corpus jobs for testing."""

_LOWERCASE_TEXT = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_TERMS = rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')"

MINHASH_GROUPS = rf"""
WITH RECURSIVE
worded AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+') AS w FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(w[i : i + 4], ' ') FOR i IN generate_series(1, greatest(len(w) - 4, 1))]
    ) AS shingle
    FROM worded WHERE len(w) > 0
),
sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1
),
overlap AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY 1, 2
),
links AS (
    SELECT one, other
    FROM overlap JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 85 * (a.n + b.n - common)
),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n
"""

BENCHMARK_SEARCH = f"""
WITH counts AS (
    SELECT doc_id, term, count(*) AS tf
    FROM (SELECT doc_id, unnest({_TERMS}) AS term FROM documents) GROUP BY 1, 2
),
lengths AS (SELECT doc_id, sum(tf) AS n FROM counts GROUP BY 1),
norms AS (
    SELECT doc_id, 50 + (50 * n * count(*) OVER ()) // sum(n) OVER () AS m FROM lengths
),
weights AS (
    SELECT term,
        floor(1000 * ln((2 * (SELECT count(*) FROM lengths) + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM counts GROUP BY 1
),
asked AS (SELECT DISTINCT item_id, unnest({_TERMS}) AS term FROM benchmark),
scores AS (
    SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 20 * m)))::BIGINT AS score
    FROM asked JOIN weights USING (term) JOIN counts USING (term) JOIN norms USING (doc_id)
    GROUP BY 1, 2
)
SELECT item_id, row_number() OVER best_first::INTEGER AS rank, doc_id, score
FROM scores WHERE score > 0
WINDOW best_first AS (PARTITION BY item_id ORDER BY score DESC, doc_id)
QUALIFY row_number() OVER best_first <= 50
"""

_DISTANCE = "list_sum([(v[i] - c[i]) * (v[i] - c[i]) FOR i IN range(1, 65)])::BIGINT"

EMBEDDING_CLUSTERS = f"""
WITH RECURSIVE
vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE)::BIGINT FOR x IN embedding] AS v FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
),
centroids(step, cluster, c) AS (
    SELECT 0, (row_number() OVER (ORDER BY sha256('3:' || vec_id)) - 1)::INTEGER AS cluster, v
    FROM vectors QUALIFY cluster < 8
    UNION ALL (
        WITH nearest AS (
            SELECT any_value(v) AS v, min_by(cluster, ({_DISTANCE}, cluster)) AS cluster
            FROM vectors, centroids GROUP BY vec_id
        ),
        means AS (
            SELECT cluster, i, floor(sum(v[i]) / count(*))::BIGINT AS mean
            FROM nearest, range(1, 65) AS places(i) GROUP BY 1, 2
        ),
        moved AS (SELECT cluster, list(mean ORDER BY i) AS mean FROM means GROUP BY 1)
        SELECT step + 1, cluster, coalesce(mean, c)
        FROM centroids LEFT JOIN moved USING (cluster) WHERE step < 10
    )
),
assigned AS (
    SELECT vec_id, cluster, c, {_DISTANCE} AS distance FROM vectors, centroids WHERE step = 10
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
)
SELECT vec_id, cluster, distance,
    sum(distance) OVER (PARTITION BY cluster)::BIGINT AS cluster_inertia,
    sum(distance) OVER ()::BIGINT AS inertia,
    sha256(array_to_string(c, ',')) AS centroid_sha256
FROM assigned
"""
