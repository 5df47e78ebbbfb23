-- The identified people that each delivered activity names.
-- uses: loaded_mentions
SELECT place AS delivery_id, activity_id, person.id AS lobbyist_id,
    mention.covered_position AS covered_position, mention.new AS is_new
FROM loaded_mentions
