-- Organizations whose contact differs between the classic and the corrected rule.
-- uses: current_contacts, effective_contacts
SELECT org_class, org_id, c.contact_name AS as_written_name, e.contact_name AS effective_name,
       CASE WHEN c.contact_name IS NULL THEN 'gained' WHEN e.contact_name IS NULL THEN 'lost' ELSE 'replaced' END
           AS change_type
FROM current_contacts c FULL JOIN effective_contacts e USING (org_class, org_id)
WHERE org_id IS NOT NULL AND c.contact_name IS DISTINCT FROM e.contact_name
