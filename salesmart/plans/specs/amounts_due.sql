SELECT *, ${amount_due}::DOUBLE AS amount_due FROM ${defaulted_sale_figures}
