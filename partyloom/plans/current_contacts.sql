-- The greatest name among each organization's contacts without a start date.
SELECT c_ocprty_pointsofcontaabc AS org_class, i_ocprty_pointsofcontaabc AS org_id,
       max(contactnameabc) AS contact_name
FROM contacts
WHERE c_ocprty_pointsofcontaabc > '0' AND effectivefromabc = 'NULL'
GROUP BY ALL
