SELECT n_customers, n_buyers,
       coalesce(round_even(buyer_percent, 0)::BIGINT || '%', '') AS buyer_share, n_top,
       coalesce(format('{:.1f}%', round_even(1000 * n_top / nullif(n_customers, 0), 0) / 10), '')
           AS top_share,
       n_up, volume,
       if(volume < 0, 'Q-', 'Q') || format('{:,}', round_even(abs(volume), 0)::BIGINT)
           AS volume_text
FROM $portfolio_kpis_by_filter
WHERE coalesce(rep_name, segment, tier) IS NULL
