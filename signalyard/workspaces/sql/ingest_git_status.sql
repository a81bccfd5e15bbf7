SELECT object_id AS workspace_id, s.fetched_at AS time_generated,
    {{text_or: s.doc | remoteCommitHash | ''}} AS remote_commit_hash,
    {{text_or: s.doc | workspaceHead | ''}} AS workspace_head,
    len(list_filter(json_extract(s.doc, '$.changes[*]'),
        lambda change: {{text: change | conflictType}} NOT IN ('None', '')))::INT AS conflicted_items,
    len(json_extract(s.doc, '$.changes[*]'))::INT AS unsynced_changes,
    {{text_or: c.doc | gitProviderDetails.gitProviderType | ''}} AS git_provider_type,
    {{text_or: c.doc | gitProviderDetails.repositoryName | ''}} AS repository_name,
    {{text_or: c.doc | gitProviderDetails.branchName | ''}} AS branch_name
FROM {{responses: git_status}} s LEFT JOIN {{responses: git_connection}} c USING (object_id)
WHERE json_type(s.doc) = 'OBJECT'
