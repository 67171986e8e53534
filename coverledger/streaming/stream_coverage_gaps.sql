SELECT company_ein, plan_type, gap_start, gap_end, gap_length_days FROM gaps
