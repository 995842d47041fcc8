-- Words, source size and word target of each document: sources weigh 5, 2, 1
-- in turn, share 150% of all words and give at most twice their size.
WITH RECURSIVE sized AS (
    SELECT doc_id, source,
           coalesce(len(regexp_extract_all(text, '[^\x20\x09-\x0D]+')), 0)::BIGINT AS size
    FROM documents
), sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           CASE (row_number() OVER (ORDER BY source COLLATE "binary" NULLS LAST) - 1) % 3
               WHEN 0 THEN 5.0 WHEN 1 THEN 2.0 ELSE 1.0 END::DOUBLE AS weight
    FROM sized
    GROUP BY source
), rounds AS (
    -- each round shares what the full sources left over among the others
    SELECT 0 AS round, source, source_size, weight, FALSE AS is_full,
           1.5 * sum(source_size) OVER () * weight / sum(weight) OVER () AS target
    FROM sources
    UNION ALL
    SELECT round + 1, source, source_size, weight, target >= 2 * source_size,
           CASE WHEN target >= 2 * source_size THEN 2.0 * source_size
                ELSE (1.5 * sum(source_size) OVER ()
                      - sum(CASE WHEN target >= 2 * source_size THEN 2.0 * source_size ELSE 0 END) OVER ())
                     * weight / sum(CASE WHEN target >= 2 * source_size THEN 0 ELSE weight END) OVER () END
    FROM rounds
    WHERE round < (SELECT count(*) FROM sources)
)
SELECT doc_id, size, source_size, target
FROM sized JOIN rounds ON sized.source IS NOT DISTINCT FROM rounds.source
WHERE round = (SELECT max(round) FROM rounds)
