SELECT product_id, name, category, edited_at
FROM product_edits
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY edited_at DESC, edit_id DESC) = 1
    AND op <> 'delete'
UNION ALL
SELECT product_id, name, category, NULL FROM products ANTI JOIN product_edits USING (product_id)
