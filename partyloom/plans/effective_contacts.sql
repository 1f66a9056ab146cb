-- The greatest name among each organization's contacts in effect.
-- uses: contact_windows
SELECT org_class, org_id, max(contact_name) AS contact_name
FROM contact_windows
WHERE window_state = 'effective'
GROUP BY ALL
