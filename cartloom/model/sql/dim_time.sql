SELECT
    order_dow, order_hour_of_day,
    ['Dimanche', 'Lundi', 'Mardi', 'Mercredi', 'Jeudi', 'Vendredi', 'Samedi'][
        if(order_dow BETWEEN 0 AND 5, order_dow + 1, 7)
    ] AS day_name,
    CASE
        WHEN order_hour_of_day BETWEEN 6 AND 11 THEN 'Matin'
        WHEN order_hour_of_day BETWEEN 12 AND 17 THEN 'Apres-midi'
        WHEN order_hour_of_day BETWEEN 18 AND 21 THEN 'Soir'
        ELSE 'Nuit'
    END AS time_slot
FROM (SELECT DISTINCT order_dow, order_hour_of_day FROM stg_orders)
