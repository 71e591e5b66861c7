-- Scores every query against every other row.
WITH whole_numbers AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS components
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT asking.vec_id AS query_id, offered.vec_id, list_dot_product(asking.components, offered.components) AS score
    FROM whole_numbers AS asking
    JOIN whole_numbers AS offered ON offered.vec_id <> asking.vec_id
    WHERE asking.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER best_first)::INTEGER AS rank, vec_id, score::BIGINT AS score
FROM scored
WINDOW best_first AS (PARTITION BY query_id ORDER BY score DESC, vec_id)
QUALIFY rank <= 5
