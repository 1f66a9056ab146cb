-- Each contact's owner, with a default class.
-- uses: contact_windows
SELECT org_class, org_id, contact_name FROM contact_windows
