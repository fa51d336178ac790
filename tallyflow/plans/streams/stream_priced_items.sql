SELECT * FROM ${clean_priced_items}
