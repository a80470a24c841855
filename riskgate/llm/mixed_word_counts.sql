WITH RECURSIVE sized AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size
    FROM documents
), sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized GROUP BY source
), shares(step, share) AS (
    SELECT 0, 0::DOUBLE
    UNION ALL
    SELECT step + 1, (
        SELECT (1.5 * sum(source_size) - sum(if(2 * source_size < share * weight, 2 * source_size, 0)))
               / sum(if(2 * source_size < share * weight, 0, weight))
        FROM sources
    )
    FROM shares WHERE step < (SELECT count(*) FROM sources)
), planned AS (
    SELECT *, least(2 * source_size, weight * share)::DOUBLE AS target,
           if(source_size = 0, 0, target / source_size) AS rate
    FROM (SELECT *, (SELECT max(share) FROM shares) AS share FROM sources)
)
SELECT doc_id, size, source_size, target,
       size * (floor(rate)::BIGINT + (
           ('0x' || md5('0:' || doc_id)[:13])::BIGINT / pow(16, 13) < rate - floor(rate)
       )::BIGINT) AS taken
FROM sized JOIN planned ON sized.source IS NOT DISTINCT FROM planned.source
