-- uses: appearance_links
SELECT league, season, match_day, team, canonical_team, player,
    if(linked IS NULL, 'no_match', 'match_unlinked') AS reason
FROM appearance_links
WHERE linked IS NOT TRUE
