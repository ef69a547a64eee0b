WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
)
SELECT q.vec_id AS query_id,
       row_number() OVER (PARTITION BY q.vec_id ORDER BY list_dot_product(q.vector, v.vector) DESC, v.vec_id)::INTEGER
           AS rank,
       v.vec_id, list_dot_product(q.vector, v.vector)::BIGINT AS score
FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id
WHERE q.vec_id % 20 = 0
QUALIFY rank <= 20
