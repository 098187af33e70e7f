SELECT merchant_id FROM merchants WHERE coalesce(city, region, country) IS NULL
