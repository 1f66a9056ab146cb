-- Periods between an organization's contact windows that none of them covers.
-- uses: contact_windows
SELECT org_class, org_id,
       max(valid_to) OVER (PARTITION BY org_class, org_id ORDER BY valid_from
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS gap_start,
       valid_from AS gap_end
FROM contact_windows
WHERE window_state IN ('future', 'expired', 'effective') AND org_id IS NOT NULL
QUALIFY gap_start < gap_end
