SELECT c.model_name, c.version AS champion_version,
  (SELECT max(m.version) FROM model_versions m WHERE m.model_name = c.model_name AND m.version < c.version) AS rollback_version
FROM model_versions c WHERE list_contains(c.aliases, 'champion')
