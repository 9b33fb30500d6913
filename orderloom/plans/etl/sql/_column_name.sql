lower(trim(regexp_replace(
    replace(replace(replace(raw_header, '(DateOrders)', ''), '(real)', 'real'), '(scheduled)', 'scheduled'),
    '[^A-Za-z0-9]+', '_', 'g'), '_'))
