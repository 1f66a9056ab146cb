-- The greatest name among the contacts in effect when each party's contract began.
-- uses: contact_windows
SELECT p.*, max(w.contact_name) AS contact_name
FROM (
    SELECT DISTINCT c_ocprty_contractrolesabc AS org_class, i_ocprty_contractrolesabc AS org_id,
           cabc AS contract_class, iabc AS contract_id, valid_time(startdateabc) AS start_at
    FROM party_roles JOIN contract_stubs ON cabc = c_occtrstb_contractrolesabc AND iabc = i_occtrstb_contractrolesabc
) p
LEFT JOIN contact_windows w
  ON w.org_class = p.org_class AND w.org_id = p.org_id AND w.org_class > '0'
 AND p.start_at BETWEEN w.valid_from AND w.valid_to
WHERE p.org_class IS NOT NULL AND p.org_id IS NOT NULL AND p.start_at IS NOT NULL
GROUP BY ALL
