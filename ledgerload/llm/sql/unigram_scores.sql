-- The part of language_model_scores that doesn't depend on contexts. The end token is ''.
-- DuckDB has no CRC-32, so the caller supplies the relation held_out_ids (doc_id).
WITH texts AS (
    SELECT doc_id, doc_id IN (SELECT doc_id FROM held_out_ids) AS held_out,
           translate(coalesce(text, ''),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered
    FROM documents
), tokens AS (
    SELECT doc_id, held_out,
           unnest(list_append(regexp_extract_all(lowered, '[^\x20\x09-\x0D]+'), '')) AS token
    FROM texts
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known,
       (SELECT sum(c)::BIGINT FROM counts) AS train_tokens,
       sum(log10((coalesce(c, 0) + 1) / (SELECT sum(c + 1) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
