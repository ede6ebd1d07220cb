-- Each exact model name with its largest version's entry.
SELECT name, arg_max(flavor, version) AS flavor, arg_max(uri, version) AS uri, max(version) AS version,
       arg_max(output_schema, version) AS output_schema, arg_max(options, version) AS options
FROM model_versions GROUP BY name
