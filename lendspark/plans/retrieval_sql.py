"""Reference SQL (DuckDB dialect) for the vector-table checks that SQL can state."""

from __future__ import annotations

_UNIQUE = "(SELECT DISTINCT ON (vec_id) * FROM text_vectors ORDER BY vec_id)"

INVALID_VECTORS_SQL = f"""
SELECT vec_id, corpus, problem FROM (
  SELECT vec_id, corpus,
         CASE WHEN embedding IS NULL THEN 'null'
              WHEN len(embedding) <> 64 THEN 'length'
              WHEN list_bool_and(list_transform(embedding, lambda x: x = 0)) THEN 'zero'
              WHEN NOT list_bool_and(list_transform(embedding, lambda x: isfinite(x)))
                THEN 'nonfinite'
         END AS problem
  FROM {_UNIQUE}
) WHERE problem IS NOT NULL
"""

UNION_CORPORA_SQL = f"""
SELECT vec_id,
       CASE WHEN corpus = 'query' THEN 'SQL: ' || name ELSE 'Beam: ' || name END AS label,
       CASE WHEN corpus = 'query' THEN 'query' ELSE split_part(name, '::', 1) END AS grp,
       embedding
FROM {_UNIQUE}
"""
