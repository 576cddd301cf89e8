SELECT group_id, topic, partition_no, arg_max(next_offset, commit_id) AS next_offset
FROM group_commits
GROUP BY ALL
