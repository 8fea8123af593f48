-- Rounded half away from zero in whole cents, because avg() of decimals is floating point.
((200 * sum(order_amount) + sign(sum(order_amount)) * count(order_amount))::HUGEINT
    // nullif(2 * count(order_amount), 0) * 0.01)::DECIMAL(10, 2)
