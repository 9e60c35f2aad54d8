"""DuckDB reference implementations of the corpus queries expressible in SQL. For testing only; not meant to scale."""

_WORD = r"'[^\x20\x09-\x0D]+'"
_LOWER_CASE = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

JACCARD_COMPONENTS = f"""
    WITH RECURSIVE
    worded AS (SELECT doc_id, regexp_extract_all({_LOWER_CASE}, {_WORD}) AS words FROM documents),
    shingles AS (
        SELECT DISTINCT doc_id, concat_ws(' ', words[i], words[i + 1], words[i + 2]) AS shingle
        FROM (SELECT *, unnest(generate_series(1, greatest(len(words) - 2, 1))) AS i FROM worded WHERE words <> [])),
    sizes AS (
        SELECT doc_id, count(DISTINCT shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1),
    overlaps_of AS (
        SELECT a.doc_id, b.doc_id AS other_id, count(*) AS common
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
    links AS (
        SELECT o.doc_id, other_id FROM overlaps_of o JOIN sizes a USING (doc_id) JOIN sizes b ON b.doc_id = other_id
        WHERE 100 * common >= 90 * (a.n_shingles + b.n_shingles - common)),
    reached AS (
        SELECT doc_id AS origin, doc_id FROM documents
        UNION SELECT origin, other_id FROM reached JOIN links USING (doc_id))
    SELECT doc_id, n_shingles, component_id FROM documents JOIN sizes USING (doc_id)
    JOIN (SELECT origin, min(doc_id) AS component_id FROM reached GROUP BY origin) ON origin = doc_id"""

WARC_ROUND_TRIP = """
    SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type,
           refers_to, url
    FROM (SELECT *, if(payload_bytes >= 1000, nullif(max(page_id) OVER (PARTITION BY html), page_id), NULL) AS refers_to
          FROM (SELECT *, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest
                FROM pages))"""

EXACT_TOP_K = """
    WITH vectors AS (
        SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector FROM embeddings
        WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding))
    SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
           vec_id, score
    FROM (SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
          FROM vectors q JOIN vectors c ON c.vec_id <> q.vec_id WHERE q.vec_id % 100 = 0)
    QUALIFY rank <= 10"""
