-- The required columns of the organizations.
SELECT cabc, iabc, nameabc, corporatetaxnabc, lastupdatedateabc, partytypeabc FROM organizations
