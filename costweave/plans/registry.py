"""The freight ERP preset: entity specs of the 39 entities and the cascade rules.

Entity names and JSON keys are the ones the upstream ERP sends.
"""

from __future__ import annotations

from costweave.specs import CascadeRule, Field, Registry, TableSpec

def _f(name: str, erp: str, kind: str = "uuid", length: int | None = None) -> Field:
    return Field(name, erp, kind, length)


def _coded(table: str, entity: str, name_len: int = 50, extra: tuple[Field, ...] = ()) -> TableSpec:
    return TableSpec(
        table,
        entity,
        (_f("id", "Ссылка"), _f("code", "Код", "text", 50), _f("name", "Наименование", "text", name_len), *extra),
        ("id",),
    )


def _named(table: str, entity: str, extra: tuple[Field, ...] = ()) -> TableSpec:
    return TableSpec(table, entity, (_f("id", "Ссылка"), _f("name", "Наименование", "text", 50), *extra), ("id",))


def _plain_doc(table: str, entity: str, view_len: int = 255) -> TableSpec:
    return TableSpec(
        table,
        entity,
        (
            _f("id", "Ссылка"),
            _f("date", "Дата", "ts"),
            _f("number", "Номер", "text", 50),
            _f("view_name", "Представление", "text", view_len),
        ),
        ("id",),
    )


# ERP entity names and JSON keys of the preset, as the upstream ERP sends them.
SPECS: tuple[TableSpec, ...] = (
    # Dimensions
    _coded("ref_departments", "Справочник.ПодразделенияОрганизаций"),
    _coded("ref_cost_categories", "Справочник.тп_СтатьиЗатрат"),
    _coded("ref_types_transport", "Справочник.тп_ВидыТранспорта"),
    _named("ref_transports", "Справочник.тп_Машины", (_f("type_transport_id", "ВидТранспорта"),)),
    _coded("ref_countries", "Справочник.СтраныМира"),
    _coded("ref_cities", "Справочник.тп_Города", extra=(_f("country_id", "Страна"),)),
    _named("ref_counterparties", "Справочник.Контрагенты"),
    _named(
        "ref_routes",
        "Справочник.тп_Маршруты",
        (_f("out_city_id", "ГородОтправитель"), _f("in_city_id", "ГородПолучатель")),
    ),
    _coded(
        "ref_warehouses",
        "Справочник.тп_Склады",
        extra=(
            _f("city_id", "Город"),
            _f("country_id", "Страна"),
            _f("department_id", "Подразделение"),
            _f("telegram_address", "АдресСкладаТелеграм", "text"),
            _f("customs", "Таможня", "bool"),
        ),
    ),
    _coded("ref_cargo_categories", "Справочник.тп_КатегорияГруза", name_len=100),
    _coded(
        "ref_goods_types",
        "Справочник.тп_ВидыТоваров",
        extra=(
            _f("is_group", "ЭтоГруппа", "bool"),
            _f("cargo_category_id", "КатегорияГруза"),
            _f("parent_id", "Родитель"),
        ),
    ),
    _coded("ref_package_types", "Справочник.тп_ТипыУпаковок"),
    TableSpec(
        "ref_clients",
        "Справочник.тп_Клиенты",
        (
            _f("id", "Ссылка"),
            _f("code", "КодКлиента", "text", 50),
            _f("name", "Наименование", "text", 50),
            _f("client_lastname", "КлиентФамилия", "text", 50),
            _f("client_firstname", "КлиентИмя", "text", 50),
            _f("client_passport_number", "КлиентНомерПаспорта", "text", 20),
            _f("client_passport_series", "КлиентСерияПаспорта", "text", 20),
            _f("client_phone_telegram", "КлиентНомерТелефонаТелеграм", "text", 50),
            _f("client_phone", "КлиентНомерТелефона", "text", 50),
            _f("repr_lastname", "ПредставительФамилия", "text", 50),
            _f("repr_firstname", "ПредставительИмя", "text", 50),
            _f("repr_passport_series", "ПредставительСерияПаспорта", "text", 20),
            _f("repr_passport_number", "ПредставительНомерПаспорта", "text", 20),
            _f("repr_phone", "ПредставительТелефона", "text", 50),
            _f("rg_lastname", "РГФамилия", "text", 50),
            _f("rg_passport_series", "РГСерияПаспорта", "text", 20),
            _f("rg_passport_number", "РГНомерПаспорта", "text", 20),
            _f("rg_phone", "РГНомерТелефона", "text", 50),
            _f("rg_name", "РегиональныйПредставитель", "text", 100),
        ),
        ("id",),
    ),
    _coded(
        "ref_price_types",
        "Справочник.тп_ВидыЦенИСкидок",
        name_len=100,
        extra=(_f("movement_type", "ТипДвижения", "text", 50),),
    ),
    TableSpec(
        "ref_goods",
        "Товары",
        (
            _f("id", "Товар"),
            _f("barcode", "ШК", "text"),
            _f("receipt_id", "ПриемТовара"),
            _f("client_id", "Клиент"),
            _f("package_type_id", "ТипУпаковки"),
            _f("goods_type_id", "ВидТовара"),
            _f("volume", "Объем", "double"),
            _f("weight", "Вес", "double"),
            _f("length", "Длина", "double"),
            _f("width", "Ширина", "double"),
            _f("height", "Высота", "double"),
            _f("price", "Цена", "double"),
            _f("price_per_m3", "ЦенаЗаКуб", "double"),
            _f("price_per_ton", "ЦенаЗаТонну", "double"),
            _f("amount", "Сумма", "money"),
            _f("is_mail", "ЭтоПочта", "bool"),
            _f("is_return", "ВозвратТовара", "bool"),
            _f("by_weight", "ПоВесу", "bool"),
            _f("place_number", "НомерМеста", "int"),
            _f("total_places", "ВсегоМест", "int"),
            _f("order_number", "НомерОрдера", "text"),
            _f("days_in_transit", "ДнейВПути", "int"),
            _f("arrival_date", "ДатаПрибытияИлиТекущая", "ts"),
            _f("total_amount", "СуммаВсего", "money"),
        ),
        ("id",),
    ),
    # Documents
    TableSpec(
        "doc_transfers",
        "Документ.тп_ПеремещениеТовара",
        (
            _f("id", "Ссылка"),
            _f("date", "Дата", "ts"),
            _f("number", "Номер", "text", 50),
            _f("type_transfer", "ВидПеремещения", "text", 50),
            _f("out_warehouse_id", "СкладОтправитель"),
            _f("in_warehouse_id", "СкладПолучатель"),
            _f("route_id", "Маршрут"),
            _f("transport_id", "ТранспортноеСредство"),
            _f("document_id", "ДокументОснование"),
            _f("cargo_category_id", "КатегорияГруза"),
            _f("view_name", "Представление", "text", 100),
        ),
        ("id", "date"),
        scope=("id",),
        by_month=True,
    ),
    TableSpec(
        "doc_link_goods_transfers",
        "Документ.тп_ПеремещениеТовара.Товары",
        (_f("transfer_id", "СсылкаДокумента"), _f("goods_id", "Товар")),
        ("transfer_id", "goods_id"),
        scope=("transfer_id",),
    ),
    TableSpec(
        "doc_receipts",
        "Документ.тп_ПриемТовара",
        (
            _f("id", "Ссылка"),
            _f("date", "Дата", "ts"),
            _f("number", "Номер", "text", 50),
            _f("warehouse_id", "Склад"),
            _f("client_id", "Клиент"),
            _f("shop_address", "АдресМагазинаНаименование", "text", 200),
            _f("shop_phone", "ТелефонМагазина", "text", 50),
            _f("shop_name", "НаименованиеМагазина", "text", 100),
            _f("view_name", "Представление", "text", 100),
        ),
        ("id", "date"),
        scope=("id",),
    ),
    TableSpec(
        "doc_link_goods_receipts",
        "Документ.тп_ПриемТовара.Товары",
        (_f("receipt_id", "СсылкаДокумента"), _f("goods_id", "Товар")),
        ("receipt_id", "goods_id"),
        scope=("receipt_id",),
    ),
    _plain_doc("doc_discounts_on_goods", "Документ.тп_СкидкиНаТовар", 100),
    _plain_doc("doc_additional_transfer_costs", "Документ.тп_ДополнительныеРасходыНаПеремещение"),
    _plain_doc("doc_debt_return", "Документ.тп_ВозвратДолга"),
    _plain_doc("doc_freight_rate_change", "Документ.тп_ИзменениеСтавкиЗаПеревозку"),
    _plain_doc("doc_registers_adjustment", "Документ.тп_КорректировкаРегистров"),
    _plain_doc("doc_goods_acceptance_correction", "Документ.тп_ИсправлениеПриемаТовара"),
    _plain_doc("doc_mutual_settlement_correction", "Документ.тп_ИсправлениеВзаиморасчетов"),
    _plain_doc("doc_barcode_recalculation", "Документ.тп_ПересчетШКПоПеремещениям"),
    _plain_doc("doc_delivery_transfer", "Документ.тп_ПеремещениеПодДоставку"),
    _plain_doc("doc_additional_costs", "Документ.тп_ДополнительныеРасходы"),
    _plain_doc("doc_payment_receipt", "Документ.тп_ПриемОплаты"),
    _plain_doc("doc_goods_return", "Документ.тп_ВозвратТовара"),
    _plain_doc("doc_payment_return_link", "ДокументСсылка.тп_ВозвратОплаты"),
    _plain_doc("doc_express_acceptance_recalculation_link", "ДокументСсылка.тп_ПересчетЭкспрессПриемок"),
    # Registers
    TableSpec(
        "reg_goods_location",
        "МестонахождениеТовара",
        (
            _f("registrar_id", "Регистратор"),
            _f("date", "Период", "ts"),
            _f("goods_id", "Товар"),
            _f("registrar_type", "ТипРегистратора", "text"),
            _f("warehouse_id", "Склад"),
            _f("car_id", "Машина"),
            _f("arrival_route_id", "МаршрутПрихода"),
            _f("sender_warehouse_id", "СкладОтправитель"),
            _f("goods_status", "СтатусТовара", "int"),
        ),
        ("registrar_id", "date", "goods_id", "registrar_type"),
        scope=("registrar_id",),
    ),
    TableSpec(
        "reg_direct_expenses",
        "ПрямыеЗатраты",
        (
            _f("registrar_id", "Регистратор"),
            _f("goods_doc_id", "ДокументСТоварами"),
            _f("date", "Дата", "ts"),
            _f("registrar_type", "ТипРегистратора", "text", 128),
            _f("goods_doc_type", "ТипДокументаСТоварами", "text", 128),
            _f("cost_category_id", "СтатьяЗатрат"),
            _f("route_id", "Маршрут"),
            _f("department_id", "Подразделение"),
            _f("amount", "СуммаСтавка", "money"),
        ),
        ("registrar_id", "goods_doc_id", "date", "registrar_type", "cost_category_id"),
        scope=("registrar_id",),
        by_month=True,
    ),
    TableSpec(
        "reg_general_expenses",
        "ОбщиеЗатраты",
        (
            _f("registrar_id", "Регистратор"),
            _f("date", "Период", "ts"),
            _f("cost_category_id", "СтатьяЗатрат"),
            _f("is_previous_period", "ЭтоРасходПрошлогоПериода", "bool"),
            _f("amount", "СуммаUSD", "money"),
        ),
        ("registrar_id", "date", "cost_category_id"),
        scope=("registrar_id",),
        by_month=True,
    ),
    TableSpec(
        "reg_warehouse_expenses",
        "СкладскиеЗатраты",
        (
            _f("registrar_id", "Регистратор"),
            _f("date", "Период", "ts"),
            _f("movement_type", "ВидДвижения", "text"),
            _f("organization_id", "Организация"),
            _f("cost_category_id", "СтатьяЗатрат"),
            _f("department_id", "Подразделение"),
            _f("amount", "СуммаUSD", "money"),
            _f("storno", "Сторно", "bool"),
        ),
        ("registrar_id", "date", "cost_category_id"),
        scope=("registrar_id",),
        by_month=True,
    ),
    TableSpec(
        "reg_cost_and_payment_goods",
        "ТЗСтоимостьИОплатаТоваров",
        (
            _f("registrar_id", "Регистратор"),
            _f("date", "Дата", "ts"),
            _f("goods_id", "Товар"),
            _f("registrar_type", "ТипРегистратора", "text"),
            _f("amount", "Сумма", "double"),
            _f("price_type_id", "ВидЦены"),
            _f("storno", "Сторно", "bool"),
        ),
        ("registrar_id", "date", "goods_id", "registrar_type"),
        scope=("registrar_id",),
    ),
    # The tombstone queue; inside a tombstone row the envelope's two keys name the object.
    TableSpec(
        "deleted_object",
        "ТП_ДанныеНаУдаление",
        (_f("object_id", "Данные"), _f("name_metadata", "НаименованиеМетаданных", "text")),
        ("object_id", "name_metadata"),
    ),
)

#: Entity name of the tombstone queue.
TOMBSTONE_ENTITY = "ТП_ДанныеНаУдаление"

# One-level cascades: deleting a transfer or a receipt also deletes these child rows.
CASCADE_RULES: dict[str, tuple[CascadeRule, ...]] = {
    "Документ.тп_ПеремещениеТовара": (
        CascadeRule("doc_link_goods_transfers", "transfer_id"),
        CascadeRule("reg_goods_location", "registrar_id"),
        CascadeRule("reg_direct_expenses", "goods_doc_id"),
    ),
    "Документ.тп_ПриемТовара": (
        CascadeRule("doc_link_goods_receipts", "receipt_id"),
        CascadeRule("ref_goods", "receipt_id"),
        CascadeRule("reg_goods_location", "registrar_id"),
    ),
}


PRESET = Registry(SPECS, dict(CASCADE_RULES), TOMBSTONE_ENTITY)


__all__ = ["CASCADE_RULES", "PRESET", "SPECS", "TOMBSTONE_ENTITY", "CascadeRule", "Field", "Registry", "TableSpec"]
