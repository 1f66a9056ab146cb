-- The contacts that have an owner.
-- uses: renamed_contacts
SELECT * FROM renamed_contacts WHERE org_class > '0'
