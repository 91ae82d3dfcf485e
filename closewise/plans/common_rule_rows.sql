-- Typed values of every receipt for the count rules (DuckDB); follows common_receipts.
typed AS (
    SELECT r.*, p.p_premium, p.p_commission, p.p_commission_gross, p.p_commission_net, p.p_commission_extra,
           p.p_tax_id, p.p_policy_no, p.p_billing_date, p.p_status,
           CASE WHEN regexp_full_match(trim(r.premium), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(r.premium) AS DECIMAL(18,4)) END AS prem,
           CASE WHEN regexp_full_match(trim(r.commission), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(r.commission) AS DECIMAL(18,4)) END AS com,
           coalesce(CASE WHEN regexp_full_match(trim(r.commission_gross), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(r.commission_gross) AS DECIMAL(18,4)) END, 0) AS g,
           coalesce(CASE WHEN regexp_full_match(trim(r.commission_net), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(r.commission_net) AS DECIMAL(18,4)) END, 0) AS n,
           coalesce(CASE WHEN regexp_full_match(trim(r.commission_extra), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(r.commission_extra) AS DECIMAL(18,4)) END, 0) AS e
    FROM receipts r LEFT JOIN rc_pos p ON p.file_id = r.file_id
)
