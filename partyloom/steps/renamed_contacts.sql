-- The contacts under the library's column names.
SELECT c_ocprty_pointsofcontaabc AS org_class, i_ocprty_pointsofcontaabc AS org_id, contactnameabc AS contact_name,
       effectivefromabc AS effective_from, effectivetoabc AS effective_to
FROM contacts
