SELECT action_id, ref || ' - ' || label AS title FROM training_actions
