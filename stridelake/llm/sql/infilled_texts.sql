WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+') AS units,
           len(units) AS n,
           [('0x' || substr(sha256('42:' || doc_id), place, 8))::BIGINT FOR place IN [1, 9, 17, 25]] AS draws,
           least(draws[1] % (n + 1), draws[2] % (n + 1)) AS low,
           greatest(draws[1] % (n + 1), draws[2] % (n + 1)) AS high
    FROM documents
),
cut AS (
    SELECT doc_id, whole, n,
           CASE WHEN whole = '' OR regexp_matches(whole, '<[PSM]>') OR draws[3] % 100 >= 50 THEN 'plain'
                WHEN draws[4] % 100 < 80 THEN 'spm' ELSE 'psm' END AS form,
           coalesce(array_to_string(units[1:low], ''), '') AS head,
           coalesce(array_to_string(units[low + 1:high], ''), '') AS middle,
           coalesce(array_to_string(units[high + 1:n], ''), '') AS tail
    FROM drawn
)
SELECT doc_id, n, form,
       CASE WHEN form <> 'plain' THEN length(head) END AS prefix_chars,
       CASE WHEN form <> 'plain' THEN length(middle) END AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN '<P>' || head || '<S>' || tail || '<M>' || middle
                        WHEN 'spm' THEN '<S>' || tail || '<P>' || head || '<M>' || middle
                        ELSE whole END) AS output_sha256,
       sha256(whole) AS restored_sha256
FROM cut
