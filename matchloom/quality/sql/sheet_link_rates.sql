-- uses: linked_match_sheet
SELECT league, season, count(*) AS appearances, count(*) FILTER (link = 'linked') AS linked,
    count(*) FILTER (lineup_date <> match_date) AS shifted,
    count(*) FILTER (lineup_player <> player_name) AS respelled,
    count(*) FILTER (link = 'contested') AS contested,
    100 * linked / appearances AS link_rate
FROM linked_match_sheet
GROUP BY league, season
