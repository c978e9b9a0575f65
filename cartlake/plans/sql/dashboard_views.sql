SELECT table_name AS view_name, row_count, NULL::BIGINT AS total_orders FROM gold_star_build
UNION ALL SELECT 'vw_receita_mensal', count(*), coalesce(sum(total_pedidos), 0)::BIGINT FROM monthly_revenue
UNION ALL SELECT 'vw_top_categorias', count(*), coalesce(sum(total_pedidos), 0)::BIGINT FROM category_revenue
UNION ALL SELECT 'vw_entrega_por_estado', count(*), coalesce(sum(total_pedidos), 0)::BIGINT FROM delivery_by_state
UNION ALL SELECT 'vw_pedidos_atrasados', count(*), coalesce(sum(total_pedidos), 0)::BIGINT FROM late_order_summary
UNION ALL SELECT 'vw_reviews', count(*), coalesce(sum(total_pedidos), 0)::BIGINT FROM review_distribution
