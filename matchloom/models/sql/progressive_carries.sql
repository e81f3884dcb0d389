-- uses: flagged_events
SELECT event_id, match_id, team, event_type, is_progressive_carry FROM flagged_events
