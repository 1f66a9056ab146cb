-- The non-null values of each row of the master, joined by pipes.
-- uses: party_master
SELECT concat_ws('|', *COLUMNS(*)) AS record FROM party_master
