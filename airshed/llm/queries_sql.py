"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

NEAREST_EMBEDDINGS = """
with vectors as (
    select vec_id, list_transform(embedding, lambda x: floor(1024 * x::double)) as vector
    from embeddings
    where len(list_filter(embedding, lambda x: x is null or not isfinite(x))) = 0
), scores as (
    select q.vec_id as query_id, c.vec_id, list_inner_product(q.vector, c.vector)::bigint as score
    from vectors q join vectors c on q.vec_id <> c.vec_id
    where q.vec_id % 100 = 0
)
select query_id, row_number() over (partition by query_id order by score desc, vec_id)::int as rank,
       vec_id, score
from scores
qualify rank <= 10
"""

EXACT_DUPLICATES = r"""
with digests as (
    select doc_id, length(coalesce(text, '')) as n_chars,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) as text_sha256
    from documents
)
select doc_id,
       first(doc_id) over (partition by text_sha256 order by n_chars desc, doc_id) as keep_id,
       count(*) over (partition by text_sha256) as group_size,
       doc_id = keep_id as kept, text_sha256
from digests
"""
