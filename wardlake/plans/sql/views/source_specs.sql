SELECT spec_json ->> 'name' AS entity, spec_json AS spec FROM table_specs WHERE starts_with(spec_path, 'sources/')
