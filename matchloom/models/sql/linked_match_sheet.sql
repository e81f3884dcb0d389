-- uses: appearance_rows, dated_lineup_rows, match_lineup_assignment, near_player_names
WITH appearances AS (
    SELECT *, try_cast(regexp_extract(match_day, '^\d{4}-\d\d-\d\d$') AS DATE) AS match_date
    FROM appearance_rows LEFT JOIN (FROM latin_player_names WHERE feed = 'player_feed') USING (league, season, player)
),
listings AS (
    SELECT league, season, canonical_team, lineup_date, latin_name AS listed_name, min(player) AS lineup_player,
        bool_or(player_position IS DISTINCT FROM 'Substitute') AS started,
        max(coalesce(COLUMNS(['sub_in', 'shots_on_target', 'fouls_committed']), 0))
    FROM dated_lineup_rows JOIN (FROM latin_player_names WHERE feed = 'lineup_feed') USING (league, season, player)
    GROUP BY ALL
),
lineup_days AS (
    SELECT league, season, match_date, unnest([home_team, away_team]) AS canonical_team, lineup_date AS assigned_date
    FROM match_lineup_assignment
    WHERE lineup_date IS NOT NULL
),
sought AS (
    SELECT DISTINCT league, season, canonical_team, match_date, latin_name,
        coalesce(assigned_date, match_date) AS lineup_date
    FROM appearances LEFT JOIN lineup_days USING (league, season, canonical_team, match_date)
),
near_forms AS (SELECT DISTINCT league, season, listed_name, latin_name, edit_distance FROM near_player_names),
candidates AS (
    SELECT *, (league, season, canonical_team, match_date, latin_name) AS appearance,
        (league, season, canonical_team, lineup_date, listed_name) AS listing
    FROM sought
    JOIN near_forms USING (league, season, latin_name)
    JOIN listings USING (league, season, canonical_team, lineup_date, listed_name)
),
links AS (
    SELECT own.* FROM candidates AS own
    ANTI JOIN candidates AS other_listing ON other_listing.appearance = own.appearance
        AND other_listing.listing <> own.listing AND other_listing.edit_distance <= own.edit_distance
    ANTI JOIN candidates AS other_player ON other_player.listing = own.listing
        AND other_player.appearance <> own.appearance AND other_player.edit_distance <= own.edit_distance
)
SELECT league, season, match_date, canonical_team AS team, player AS player_name, minutes_played AS "minutes", goals,
    CASE WHEN isfinite(xg) THEN xg END AS xg,
    CASE WHEN lineup_date IS NOT NULL THEN 'linked' WHEN has_candidates THEN 'contested' ELSE 'unmatched' END AS link,
    lineup_date, lineup_player, edit_distance, started, sub_in, shots_on_target, fouls_committed
FROM appearances
LEFT JOIN links USING (league, season, canonical_team, match_date, latin_name)
LEFT JOIN (
    SELECT DISTINCT league, season, canonical_team, match_date, latin_name, true AS has_candidates FROM candidates
) USING (league, season, canonical_team, match_date, latin_name)
