WITH parted AS (
    SELECT *, string_split(nullif(text, ''), chr(10)) AS parts,
        ' ' || chr(9) || chr(11) || chr(12) || chr(13) AS spaces
    FROM documents
), widespread AS (
    SELECT coalesce(list(line), []) AS boilerplate
    FROM (
        SELECT line
        FROM (SELECT source, trim(unnest(parts), spaces) AS line FROM parted)
        WHERE line <> ''
        GROUP BY line
        HAVING count(DISTINCT [source]) >= 5
    )
), cleaned AS (
    SELECT *, [part FOR part IN parts IF trim(part, spaces) NOT IN boilerplate] AS spared
    FROM parted, widespread
)
SELECT
    doc_id,
    source,
    if(text IS NULL, NULL, coalesce(array_to_string(spared, chr(10)), '')) AS text,
    coalesce(len(parts), 0) AS n_lines,
    coalesce(len(parts) - len(spared), 0) AS n_removed
FROM cleaned
