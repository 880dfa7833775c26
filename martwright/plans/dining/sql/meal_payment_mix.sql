-- Revenue by payment method per restaurant, year and meal.
-- Uses: loaded_sales
SELECT
    rest_id,
    year,
    ['Breakfast', 'Lunch', 'Dinner', 'Take-Out'][meal_type] AS meal_name,
    count(*) AS visits,
    count(*) FILTER (ordered_alcohol) AS alcohol_visits,
    CAST(sum(if(method_id = 1, net, 0)) AS DECIMAL(28, 4)) AS mobile_net,
    CAST(sum(if(method_id = 2, net, 0)) AS DECIMAL(28, 4)) AS cash_net,
    CAST(sum(if(method_id = 3, net, 0)) AS DECIMAL(28, 4)) AS card_net
FROM loaded_sales
GROUP BY rest_id, year, meal_type
