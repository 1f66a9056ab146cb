-- The owned contacts in effect at the time of the export.
-- uses: contacts_checked_at
SELECT * EXCLUDE (as_of, in_window) FROM contacts_checked_at WHERE org_class > '0' AND in_window
