-- Every typed record with the list of its source's rules and whether each one holds.
SELECT *, CASE source_name
    WHEN 'transactions' THEN [
        {rule: 'transaction_id inválido o nulo', holds: transaction_id SIMILAR TO 'TXN-\d{8}-\d{5}'},
        {rule: 'user_id inválido o nulo', holds: user_id SIMILAR TO 'USR-\d{6}'},
        {rule: 'merchant_id inválido o nulo', holds: merchant_id SIMILAR TO 'MCH-\d{5}'},
        {rule: 'channel fuera de catálogo', holds: channel IN ('web', 'app', 'pos')},
        {rule: 'transaction_type fuera de catálogo', holds: transaction_type IN ('pago', 'reversa', 'retiro')},
        {rule: 'amount inválido', holds: amount > 0},
        {rule: 'currency fuera de catálogo', holds: currency IN ('PEN', 'USD', 'COP', 'MXN', 'CLP', 'ARS')},
        {rule: 'transaction_date inválida', holds: transaction_date IS NOT NULL},
        {rule: 'status fuera de catálogo', holds: status IN ('aprobado', 'rechazado', 'pendiente')},
        {rule: 'reference_id obligatorio para reversa', holds: (is_reverse AND reference_id IS NULL) IS NOT TRUE},
        {rule: 'reference_id debe ser nulo si no es reversa',
         holds: (NOT is_reverse AND reference_id IS NOT NULL) IS NOT TRUE}]
    WHEN 'merchants' THEN [
        {rule: 'merchant_id inválido o nulo', holds: merchant_id SIMILAR TO 'MCH-\d{5}'},
        {rule: 'merchant_name vacío o nulo', holds: merchant_name IS NOT NULL},
        {rule: 'category fuera de catálogo',
         holds: category IN ('retail', 'restaurante', 'farmacia', 'supermercado', 'tecnologia',
                             'transporte', 'educacion', 'salud', 'entretenimiento', 'moda')},
        {rule: 'affiliation_date inválida', holds: affiliation_date IS NOT NULL},
        {rule: 'status fuera de catálogo', holds: status IN ('activo', 'inactivo', 'suspendido')},
        {rule: 'risk_level fuera de catálogo', holds: coalesce(risk_level IN ('bajo', 'medio', 'alto'), true)}]
    ELSE [
        {rule: 'user_id nulo', holds: user_id IS NOT NULL},
        {rule: 'full_name vacío o nulo', holds: full_name IS NOT NULL},
        {rule: 'registration_date inválida', holds: registration_date IS NOT NULL}]
    END AS results
FROM typed_records
