SELECT * FROM ${orphans_of(product)} UNION ALL ${orphans_of(customer)} UNION ALL ${orphans_of(store)}
