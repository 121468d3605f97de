-- Latest and earliest craftsman birthday in the order extract.
SELECT max(craftsman_birthday) AS max_date_craft_birthday,
       min(craftsman_birthday) AS min_date_craft_birthday
FROM craft_products_orders
