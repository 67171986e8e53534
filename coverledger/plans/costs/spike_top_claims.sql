WITH last_spikes AS (
    SELECT company_ein, service_day AS window_end, current_cost
    FROM rolling_costs
    WHERE is_spike
    QUALIFY service_day = max(service_day) OVER (PARTITION BY company_ein)
)
SELECT company_ein, window_end,
       row_number() OVER (PARTITION BY company_ein
                          ORDER BY amount DESC, service_day, claim_id NULLS FIRST) AS rank_no,
       claim_id, service_day AS service_date, amount,
       amount::DOUBLE / current_cost::DOUBLE AS cost_share
FROM last_spikes JOIN claims USING (company_ein)
WHERE amount IS NOT NULL AND service_day BETWEEN window_end - 89 AND window_end
QUALIFY rank_no <= 5
