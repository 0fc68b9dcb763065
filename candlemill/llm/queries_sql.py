"""Brute-force DuckDB SQL reference implementations, used to test the results of some of the queries."""

JACCARD_COMPONENTS = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), numbered AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER along, lead(word, 2) OVER along) AS shingle
    FROM numbered
    WINDOW along AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n_words - 2, 1)
), sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS MATERIALIZED (
    SELECT one, other
    FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
    ) JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 90 * (a.size + b.size - common)
), reachable(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT doc_id, other FROM reachable JOIN links ON one = reached
)
SELECT doc_id, size AS n_shingles, min(reached) AS component_id FROM sizes JOIN reachable USING (doc_id) GROUP BY ALL
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), referring AS (
    SELECT *, CASE WHEN payload_bytes >= 100
        THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id) END AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM referring
"""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id,
        coalesce(list_sum([pair[1] * pair[2] FOR pair IN list_zip(q.vector, c.vector)]), 0)::BIGINT AS score
    FROM vectors q JOIN vectors c ON c.vec_id != q.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 5
"""

_NEAREST_CENTROIDS = """
    SELECT vec_id, vector, cluster,
        list_sum([(pair[1] - pair[2]) * (pair[1] - pair[2]) FOR pair IN list_zip(vector, centroid)])::BIGINT AS distance
    FROM vectors, centroids_{0}
    QUALIFY row_number() OVER (PARTITION BY place ORDER BY distance, cluster) = 1
"""

_CLUSTERING_ROUNDS = "".join(f""", centroids_{iteration + 1} AS MATERIALIZED (
    SELECT cluster, coalesce(moved, centroid) AS centroid
    FROM centroids_{iteration} LEFT JOIN (
        SELECT cluster, list(mean ORDER BY axis) AS moved
        FROM (
            SELECT cluster, axis, floor(sum(vector[axis]) / count(*))::BIGINT AS mean
            FROM ({_NEAREST_CENTROIDS.format(iteration)}), range(1, 65) axes(axis) GROUP BY ALL
        ) GROUP BY cluster
    ) USING (cluster)
)""" for iteration in range(5))

VECTOR_CLUSTERS = f"""
WITH vectors AS MATERIALIZED (
    SELECT vec_id, [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector,
        row_number() OVER (ORDER BY sha256('2:' || vec_id), embedding) AS place
    FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
), centroids_0 AS (
    SELECT (place - 1)::INT AS cluster, vector AS centroid FROM vectors WHERE place <= 40
){_CLUSTERING_ROUNDS}
SELECT vec_id, cluster, distance, (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
    (sum(distance) OVER ())::BIGINT AS inertia, sha256(array_to_string(centroid, ',')) AS centroid_sha256
FROM ({_NEAREST_CENTROIDS.format(5)}) JOIN centroids_5 USING (cluster)
"""

# This ignores aliases, so its verdicts only apply to pages that declare none.
VERDICTS_BY_URL_RULES = """
WITH rules(action, rule_host, rule_path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
        ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), parsed AS (
    SELECT page_id,
        translate(
            regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(action, 'allow') AS verdict,
    if(action = 'block', rule, null) AS blocked_by
FROM parsed LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

# CRC-32 is computed byte by byte, using a lookup table generated from the reversed polynomial 0xEDB88320 (3988292384).
RESAMPLED_DOCUMENTS = r"""
WITH split AS MATERIALIZED (
    SELECT doc_id, is_target, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT doc_id, false AS is_target, text FROM documents UNION ALL SELECT NULL, true, text FROM benchmark)
), features AS MATERIALIZED (
    SELECT doc_id, is_target, hex(encode(unnest(
        words || [pair[1] || ' ' || pair[2] FOR pair IN list_zip(words, words[2:], true)]
    ))) AS digits
    FROM split
), crc_table AS MATERIALIZED (
    SELECT list(list_reduce(range(8), lambda crc, step: xor(crc >> 1, (crc & 1) * 3988292384), n) ORDER BY n) AS steps
    FROM range(256) bytes(n)
), buckets AS MATERIALIZED (
    SELECT digits, xor(4294967295, list_reduce(
        [('0x' || pair)::BIGINT FOR pair IN regexp_extract_all(digits, '..')],
        lambda crc, byte: xor(crc >> 8, steps[(xor(crc, byte) & 255) + 1]), 4294967295
    )) % 10000 AS bucket
    FROM (SELECT DISTINCT digits FROM features), crc_table
), gains AS (
    SELECT bucket, floor(1000 * ln((t + 1) * (sum(s) OVER () + 10000) / ((s + 1) * (sum(t) OVER () + 10000)))) AS gain
    FROM (
        SELECT bucket, count(*) FILTER (NOT is_target)::DOUBLE AS s, count(*) FILTER (is_target)::DOUBLE AS t
        FROM features JOIN buckets USING (digits) GROUP BY bucket
    )
), weights AS (
    SELECT doc_id, count(*) AS n, floor(sum(gain) / n)::BIGINT AS mean_gain
    FROM features JOIN buckets USING (digits) JOIN gains USING (bucket) WHERE NOT is_target GROUP BY doc_id
), scored AS (
    SELECT doc_id, len(words) >= 20 AS is_eligible, coalesce(n, 0) AS n_features, coalesce(mean_gain, 0) AS weight,
        ('0x' || left(sha256('7:' || doc_id), 8))::BIGINT AS draw,
        weight + floor(-1000 * ln(-ln((draw::DOUBLE + 0.5) / 4294967296)))::BIGINT AS score
    FROM split LEFT JOIN weights USING (doc_id) WHERE NOT is_target
)
SELECT doc_id, n_features, weight, score, CASE WHEN is_eligible AND place <= 25 * peers // 100 THEN place END AS rank
FROM (
    SELECT *, count(*) OVER (PARTITION BY is_eligible) AS peers,
        row_number() OVER (PARTITION BY is_eligible ORDER BY score DESC, doc_id) AS place
    FROM scored
)
"""
