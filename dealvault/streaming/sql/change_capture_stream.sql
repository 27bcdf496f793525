SELECT * EXCLUDE (created_at, updated_at), 'u' AS operation_type, updated_at AS change_timestamp FROM products
