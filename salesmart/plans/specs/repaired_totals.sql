SELECT *, ${repaired_total} AS repaired_total FROM ${defaulted_sale_figures}
