-- The organizations without their two times.
SELECT * EXCLUDE (startdateabc, lastupdatedateabc) FROM organizations
