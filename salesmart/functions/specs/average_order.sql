${rounded_ratio(sum(total_amount::DECIMAL(24,2)), count(*))}
