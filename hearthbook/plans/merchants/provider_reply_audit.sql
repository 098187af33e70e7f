-- uses: usable_replies
SELECT reply_id, request_id,
       list_sort(list_distinct(
           list_filter(requested, lambda name: NOT list_contains(answered, name)))) AS omitted,
       list_sort(list_distinct(
           list_filter(answered, lambda name: NOT list_contains(requested, name)))) AS unrequested,
       (len(answered) - list_unique(answered))::INT AS n_repeats,
       omitted = [] AND unrequested = [] AND n_repeats = 0 AS is_clean
FROM (SELECT *, list_transform(items, lambda item: item[1]) AS answered FROM usable_replies)
