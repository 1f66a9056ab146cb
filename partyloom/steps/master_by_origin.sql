-- The matched and the recovered parties together.
-- uses: matched_parties, lookup_fallback
SELECT *, 'matched' AS origin FROM matched_parties UNION ALL SELECT *, 'recovered' FROM lookup_fallback
